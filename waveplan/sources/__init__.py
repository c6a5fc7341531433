"""Reading landed exports and writing validated, versioned staging tables."""
