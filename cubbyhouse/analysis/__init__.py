"""Planning and audit queries on the register that supplement the standard report."""
