"""The jobs, as DataFrame -> DataFrame plans."""
