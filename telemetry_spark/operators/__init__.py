"""DataFrame-to-DataFrame operators over decoded telemetry."""
