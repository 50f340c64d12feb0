"""Table-level plans: the cleaned layer, the star schema, exploration, analytics and reports."""
