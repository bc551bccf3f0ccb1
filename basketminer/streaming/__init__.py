"""Structured Streaming jobs over the cart event stream and landing basket files."""
