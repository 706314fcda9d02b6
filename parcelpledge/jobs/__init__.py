"""Restartable batch jobs that read and write the zones under a storage root."""
