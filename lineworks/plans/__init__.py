"""Jobs and queries composed from the operators, over stored tables or real folders."""
