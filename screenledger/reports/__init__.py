"""Report logic, implemented as DataFrame transformations."""
