"""Utilities for inspecting query plans and input sizes before execution."""
