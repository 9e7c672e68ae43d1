"""Views and reports on sales, stock, customers and staff."""
