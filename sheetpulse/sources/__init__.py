"""Reading landed sheet responses and the named tables; writing state tables."""
