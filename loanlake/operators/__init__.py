"""DataFrame -> DataFrame operators of the loan jobs."""
