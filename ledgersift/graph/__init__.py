"""Graph analytics on user-to-address payments and downstream fund flows."""
