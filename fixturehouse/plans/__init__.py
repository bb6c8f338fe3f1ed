"""Jobs composed from the operators: bronze, silver, gold and run control."""
