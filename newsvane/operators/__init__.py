"""DataFrame transformations with no dependency on the system clock, environment or network."""
