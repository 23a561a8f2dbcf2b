"""Models trained on posts. Each uses a time-based split: it is fitted on earlier rows only and applied to later ones."""
