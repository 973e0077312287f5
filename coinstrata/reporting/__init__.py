"""Star schema measures and the dashboard built from them."""
