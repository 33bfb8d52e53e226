"""Part of salesmart."""
