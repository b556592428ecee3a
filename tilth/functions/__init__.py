"""Row-level column expressions and rule tables."""
