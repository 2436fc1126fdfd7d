"""End-to-end analyses over the job exports, each a function of ``Tables``."""
