"""Generic DataFrame operators that are independent of the story and article schemas and tolerate skewed keys."""
