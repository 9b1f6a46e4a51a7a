"""Labelled pages from which the main-text weights are learnt.

All are made up for this purpose.  They show common layouts; what stands between ``[[`` and ``]]`` is main text.
"""

LABELLED_PAGES = [
    """<html><head><title>River levels</title></head><body><header><a href="/">Daily Gauge</a> <p>News from the valley
    every day</p></header><nav><ul><li><a>Home</a></li><li><a>Weather</a></li><li><a>Sport</a></li></ul></nav>
    <article><h1>[[River levels fall]]</h1><p>[[After a wet week the river has fallen below the mark.]]</p>
    <div class="ad">Buy two lamps and get one free today</div><p>[[Crews <a>opened the bridge</a> again on Friday.]]</p>
    <ul><li>[[The lower path stays shut]]</li><li>[[The mill is open]]</li></ul></article>
    <aside><h3>Most read</h3><p>Ten soups for a cold night</p></aside>
    <footer><p>Daily Gauge, all rights reserved</p></footer></body></html>""",
    """<body><div id="cookie-notice" class="notice banner"><p>We use cookies to make this site better.</p>
    <button>Accept</button></div><div class="menu"><a>Start</a> <a>Shop</a> <a>Help</a></div>
    <main><h2>[[How to mend a chair]]</h2><p>[[Take the seat off first and sand the joints.]]</p>
    <blockquote>[[Glue is patient, clamps are not.]]</blockquote><pre>[[cut 40 mm]]</pre>
    <p>[[Leave it for a day.]]</p></main>
    <section id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>Worked well for my table too</p></div>
    <div class="comment"><p>Which glue did you use here?</p></div></section>
    <form><label>Your name</label><input><p>Write a comment</p></form></body>""",
    """<body><div class="header"><h1>The Gardener</h1></div><div class="sidebar widget"><h4>Archive</h4><ul><li>May</li>
    <li>June</li></ul><p>Follow us for more tips</p></div><div class="content post entry"><h1>[[Beans in June]]</h1>
    <p>[[Sow them in a warm spot.]] <span>[[Water in the evening.]]</span></p>
    <div class="advert promo sponsored"><p>New seeds are here, order now</p></div>
    <table><tr><th>[[Row]]</th><td>[[Forty centimetres apart]]</td></tr></table></div>
    <div class="related share social"><p>You may also like roses in winter</p></div>
    <div class="footer copyright"><p>The Gardener since 1990</p></div></body>""",
    """<body><div role="navigation"><a>Top</a><a>Index</a></div><div><div><p>[[The old tower was built by masons from the coast.]]
    </p><p>[[It burnt down twice, and <b>nobody</b> knows why.]]</p><div>[[A third fire was put out in time.]]</div></div></div>
    <div class="breadcrumb"><span>Home</span> <span>History</span></div>
    <div class="newsletter popup modal"><p>Subscribe to our letter and never miss a story</p></div>
    <div role="contentinfo"><p>Contact us by post</p></div></body>""",
    """<body><nav><a>One</a></nav><article><header><p>Published on Monday by the desk</p></header><h1>[[A quiet harbour]]</h1>
    <p>[[Boats stay in when the wind turns north.]]</p><aside><p>Read more about boats and their crews here</p></aside>
    <p>[[By noon the quay is empty.]]</p><section><h2>[[What comes next]]</h2><p>[[The council meets in spring.]]</p></section>
    <div class="comments"><p>I was there and it was lovely</p><p>Nice photo of the quay</p></div>
    <form><p>Leave your thoughts</p></form><footer><p>Filed under coast and weather</p></footer></article>
    <div class="ads"><p>Rooms with a view from forty a night</p></div></body>""",
    """<body><nav class="menu"><span>Lakes</span></nav><article><h3>[[Five lakes to swim in]]</h3><p><span>[[All are clean.]]</span></p>
    <p><a>[[See the full list of the county]]</a></p><h4>[[North]]</h4><p><a>[[Blue Lake]]</a></p><p><a>[[Long Water]]</a>
    [[is the coldest.]]</p><ul><li><a>[[Map of the shore]]</a></li><li><span>[[Rules for boats]]</span></li></ul>
    <figure><figcaption>[[The jetty at dawn]]</figcaption></figure><dl><dt>[[Depth]]</dt><dd>[[Nine metres]]</dd></dl></article>
    <aside class="sidebar"><h3>Tickets</h3><p><a>Book a day at the spa</a></p></aside><footer><p>Lakes weekly</p></footer></body>""",
]
