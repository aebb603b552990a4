"""SQL user-defined functions (UDFs) and the reports built on them."""
