"""Campaign business logic, expressed as DataFrame transformations."""
