"""Generic DataFrame operators that take column names as arguments and contain no site-specific logic."""
