"""Column expressions: name matching, clock and age arithmetic, prices, HTML fields."""
