"""Business questions, the batch pipeline and job entry points."""
