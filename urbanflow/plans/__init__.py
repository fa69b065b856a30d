"""Jobs: each function takes a Spark session and the folder holding the
stored tables, reads what it needs and returns its result table. Jobs whose
result is a stored table write it first and return it as read back."""
