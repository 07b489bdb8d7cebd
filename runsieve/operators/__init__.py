"""Generic DataFrame operators, parameterized by column name and independent of training runs."""
