"""Column helpers for raw cells, text, edit lines, JSON, rendering, envelopes and time."""
