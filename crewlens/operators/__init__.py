"""DataFrame-to-DataFrame operators. They take no paths and never read the wall clock."""
