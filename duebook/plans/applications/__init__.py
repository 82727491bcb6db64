"""Credit application reports: volume, approval rates and velocity."""
