"""Generic DataFrame-to-DataFrame operators: cleansing, dense keys and quality checks."""
