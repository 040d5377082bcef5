"""End-to-end batch jobs. Each validates its input, composes operators, writes its output and reports a summary."""
