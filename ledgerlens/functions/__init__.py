"""Column expressions shared by reports, fraud rules and the codec."""
