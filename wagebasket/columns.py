"""Key column names shared across operators."""

INDUSTRY = "industry_branch_code"
INDUSTRY_NAME = "industry_branch_name"
CATEGORY = "food_category_code"
CATEGORY_NAME = "food_category_name"
REGION = "region_code"
