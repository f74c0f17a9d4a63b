"""Credit usage analysis by account, warehouse, service and time."""
