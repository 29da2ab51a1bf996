"""DataFrame transformations for taxi trips."""
