SELECT ['Promos & Discounts', 'Deposits (Statiegeld/Vidange)'] AS parents,
       ['Discount', 'Coupon', 'Loyalty Discount', 'Promotional Offer', 'Multi-Buy Deal',
        'Bottle Deposit', 'Can Deposit', 'Crate Deposit', 'Deposit Refund'] AS granulars
