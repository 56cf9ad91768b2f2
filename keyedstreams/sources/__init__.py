"""Reading topic tables and writing results."""
