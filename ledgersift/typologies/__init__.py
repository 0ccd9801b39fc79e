"""Money laundering typologies that the six screening rules do not cover."""
