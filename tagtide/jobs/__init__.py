"""Producer, consumer and table maintenance jobs built from the operators."""
