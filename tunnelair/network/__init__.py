"""Graph analytics on stations connected by shared lines: influence, neighbours and clusters."""
