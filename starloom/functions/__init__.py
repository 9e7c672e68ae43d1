"""Column expressions for dates, money, text and row-level validation rules."""
