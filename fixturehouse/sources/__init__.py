"""Readers for the warehouse's raw inputs."""
