"""Generic DataFrame operators. Keys, ordering and columns are arguments; none depends on the inspection schema."""
