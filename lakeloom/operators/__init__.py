"""Generic DataFrame operators that do not depend on business-specific columns."""
