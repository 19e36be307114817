"""Column-level functions: text, dates, numbers and banding rules."""
