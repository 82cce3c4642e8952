"""Ad hoc analyses built from user-defined SQL and Python steps."""
