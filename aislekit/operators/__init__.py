"""DataFrame-to-DataFrame building blocks: eligibility rules, funnel and
order aggregates, the mart, the first-order registry, checks, labelling,
prompts, providers, inference, supplier reports and the rate model."""
