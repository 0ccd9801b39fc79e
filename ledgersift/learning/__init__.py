"""Machine learning models built on top of the rules. They never modify alerts or risk scores."""
