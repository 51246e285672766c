"""Job market and feed health reports."""
