"""Issue tracker usage metrics, reporting views, project reports and access reviews."""
