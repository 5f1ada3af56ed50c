"""Column expressions shared by the reports: exact money measures, ratios and calendar parts."""
