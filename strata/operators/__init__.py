"""Pure DataFrame transformations. None of them collects rows or reads the clock."""
