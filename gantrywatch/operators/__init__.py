"""Traffic analyses implemented as DataFrame transformations."""
