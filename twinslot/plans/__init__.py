"""Load planning: whether a load can start, what it fetches and what it requires."""
