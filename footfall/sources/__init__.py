"""Readers and decoders for the raw message topics, and the sinks that write them back."""
