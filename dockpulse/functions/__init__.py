"""Column expressions shared by every job: time, station state, rates and geometry."""
