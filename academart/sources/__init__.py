"""Reading and writing the layers: raw ingest, CSV, workbooks, publishing."""
