"""Tests that run plans on small synthetic inputs and compare with hand-computed results."""
