"""Load planning: measure the backlog and split it into runs or slices."""
