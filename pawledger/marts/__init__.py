"""The six published marts: how each is computed, stored and registered."""
