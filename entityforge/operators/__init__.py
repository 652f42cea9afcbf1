"""DataFrame operators that entity builds are made of."""
