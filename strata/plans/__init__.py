"""End-to-end flows and reports: sales (batch and declarative), purchase orders, publishing."""
