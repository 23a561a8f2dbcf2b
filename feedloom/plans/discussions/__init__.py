"""Analysis of comment threads and the author reply graph."""
