"""Column expressions: business-rule builders, UTC day arithmetic, text
trimming and strict JSON reading of model replies."""
