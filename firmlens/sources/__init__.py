"""Reading the firm's tables with declared schemas, writing reports and documents, and the warehouse copy."""
