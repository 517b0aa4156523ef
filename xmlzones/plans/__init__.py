"""Multi-step jobs: promotion and publishing."""
