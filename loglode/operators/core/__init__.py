"""Generic DataFrame utilities: checkpoints, balanced joins, global ordering, batch reduction, connected components."""
